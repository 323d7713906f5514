"""Ad hoc SQL and natural-language queries over the Gold tables."""
