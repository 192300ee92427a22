"""End-to-end jobs: file conversions and ingestion of the housing dataset."""
