"""Input tables, request manifest and host probe, landing, the silver and gold stores, views."""
