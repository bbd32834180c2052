"""``python -m labflow ...`` runs the export job (see labflow.plans.export)."""

from labflow.plans.export import main

raise SystemExit(main())
