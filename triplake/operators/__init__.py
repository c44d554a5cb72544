"""DataFrame transforms, deduplication, upserts, analytics, quality reports, sketches and models."""
