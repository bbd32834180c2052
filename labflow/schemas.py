"""Fixed schemas of the five sources and of the two exports.

Files bind their columns by position: whatever a source calls its columns, the
n-th column is read as the n-th name below with the n-th type. Tables of the
laboratory database are first put into this order by name. Names are the source names in lower
snake_case (micro sign as ``u``, percent as ``pct``; a repeated workbook
header gets the suffix ``_1``).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()

# Project table (49 columns), in database order.
PROJECT_COLUMNS = [
    "id", "quote_id", "project_id", "date_created", "signed_quote_received",
    "date_samples_received", "sample_received", "legacy_project_id", "initial_qc",
    "number_of_items_for_initial_qc", "iqc_unit_price", "library_preparation",
    "number_of_items_for_library_prep", "lp_unit_price", "library_qc",
    "number_of_items_for_library_qc", "lqc_unit_price", "sequencing_type",
    "number_of_lanes", "seq_unit_price", "data_analysis",
    "number_of_items_for_data_analysis", "da_unit_price", "total_quoted", "price_band",
    "cost_of_project", "estimated_surplus", "project_summary", "vat", "grant_code",
    "issued", "project_tag", "comments", "status", "customer_note", "library_qc_summary",
    "sequencing_summary", "data_analysis_summary", "misc_summary", "misc1",
    "misc1_description", "misc1_qty", "misc1_unitprice", "instrument_access",
    "ins_acc_description", "ins_acc_qty", "ins_acc_unitprice", "main_contact",
    "main_contact_email",
]

# Sample table (24 columns), in database order.
SAMPLE_COLUMNS = [
    "id", "project_id", "igfid", "container_id", "well_position", "sample_number",
    "sample_name", "sample_type", "species", "sample_description", "volume_ul",
    "diluent", "concentration_ng_ul", "quantification_method",
    "bionalyzer_trace_provided", "rin_value", "dnase_treated", "pool_number",
    "workflow", "status", "concentration_ng_ul_internal_value", "trace_file",
    "container_type", "sample_qc_pass",
]

# Pre-made library table (35 columns), in database order, cleaned names.
LIBRARY_COLUMNS = [
    "id", "project_id", "container_id", "well_position", "library_name",
    "library_type", "library_prep_kit_manufacturer", "library_prep_kit_name",
    "library_prep_kit_catalogue_no", "index_1_id", "index1_sequence", "index1_length",
    "index_2_id", "index2_sequence", "index_2_length", "library_volume_ul",
    "library_average_fragment_size_bp", "library_concentration_ng_ul", "nm_library",
    "pool_no", "spike_in_phix_pct", "read_1_primer_name", "read_2_primer_name",
    "index_1_primer_name", "index_2_primer_name", "volume_ul_pool",
    "pool_average_fragment_size_bp", "pool_concentration_ng_ul", "pool_nm", "premade",
    "status", "workflow", "container_type", "species", "library_id",
]

# Column names of the library table as the laboratory database stores them,
# in database order. Cleaning drops parentheses, turns the micro sign into
# "u" and "%" into "PCT" (see labflow.functions.names).
LIBRARY_DATABASE_COLUMNS = [
    "ID", "ProjectID", "Container_ID", "Well_Position", "Library_Name", "Library_Type",
    "Library_Prep_Kit_(Manufacturer)", "Library_Prep_Kit_(Name)",
    "Library_Prep_Kit_(Catalogue_No)", "Index_1_ID", "Index1_(Sequence)",
    "Index1_(Length)", "Index_2_(ID)", "Index2_(Sequence)", "Index_2_(Length)",
    "Library_Volume_(µl)", "Library_Average_Fragment_Size_(bp)",
    "Library_Concentration_(ng/µl)", "nM_(library)", "Pool_No", "Spike-in_PhiX_(%)",
    "Read_1_Primer_name", "Read_2_Primer_name", "Index_1_Primer_name",
    "Index_2_Primer_name", "Volume_(µl)_(Pool)", "Pool_Average_Fragment_Size_(bp)",
    "Pool_Concentration_(ng/µl)", "Pool_nM", "Premade", "Status", "Workflow",
    "ContainerType", "Species", "LIbraryID",
]

# First sheet of the quote workbook (45 columns), in sheet order.
QUOTE_COLUMNS = [
    "customer_id", "quote_id", "initial_qc", "number_of_items_for_initial_qc",
    "iqc_unit_price", "library_preparation", "number_of_items_for_library_prep",
    "lp_unit_price", "library_qc", "number_of_items_for_library_qc", "lqc_unit_price",
    "sequencing_type", "number_of_lanes", "seq_unit_price", "data_analysis",
    "number_of_items_for_data_analysis", "da_unit_price", "total_quoted", "price_band",
    "cost_of_project", "estimated_surplus", "project_summary", "vat", "grant_code",
    "issued", "project_tag", "comments", "status", "customer_note", "instrument_access",
    "ins_acc_description", "ins_acc_qty", "ins_acc_unitprice", "qc",
    "library_preparation_1", "qc_1", "sequencing", "data_analysis_1", "misc", "misc1",
    "misc1_description", "misc1_qty", "misc1_unitprice", "main_contact",
    "main_contact_email",
]

REGISTRY_KEY_COLUMN = "project_igf_id"


def _struct(names: list[str], types: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, types.get(n, S), True) for n in names])


PROJECT_SCHEMA = _struct(PROJECT_COLUMNS, {"id": L, "date_created": T.DateType()})
SAMPLE_SCHEMA = _struct(SAMPLE_COLUMNS, {"id": L, "project_id": L})
LIBRARY_SCHEMA = _struct(LIBRARY_COLUMNS, {"id": L, "project_id": L})
QUOTE_SCHEMA = _struct(QUOTE_COLUMNS, {"number_of_lanes": T.FloatType()})

# Output columns of the metadata export, in file order.
METADATA_COLUMNS = [
    "project_igf_id", "sample_igf_id", "species_text", "sample_submitter_id",
    "library_preparation", "sample_type", "sample_description", "library_name",
    "library_type", "name", "email_id", "sequencing_type", "expected_lanes",
]
METADATA_KEY = "project_igf_id"

# Output columns of the sample sheet export, in file order.
SAMPLESHEET_COLUMNS = [
    "Sample_ID", "Sample_Name", "Sample_Plate", "Sample_Well", "I7_Index_ID", "index",
    "I5_Index_ID", "index2", "Sample_Project", "Description", "Pool_Number",
]
SAMPLESHEET_KEY = "Sample_Project"
SAMPLESHEET_ORDER = "Pool_Number"
