"""End-to-end jobs: zone reports, CSV loads, lake publishing and file conversion."""
