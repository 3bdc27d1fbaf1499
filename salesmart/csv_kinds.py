"""Source kinds the loader can read."""

# Manifest source kinds with a reader: object storage buckets and local/mounted paths.
SUPPORTED_KINDS = ("bucket", "local")
