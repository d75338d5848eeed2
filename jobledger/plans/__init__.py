"""End-to-end jobs: the reports and the analyses built on them."""
