"""Status and direction codes used by the lending platforms.

These are the literal code values stored in the source tables.
"""

# Application status: approved, and the status that every job excludes.
APPROVED = "001002004"
EXCLUDED = "001002001"

# Call direction: outgoing and incoming; any other value is unknown.
OUTGOING = "012001001"
INCOMING = "012001002"

# Carrier crawl status that marks a successful crawl.
CRAWL_SUCCESS = "012004002"

# Instalment status for an instalment that was repaid.
REPAID = "002005002"

# Snapshot day the jobs default to (the day before their run day).
DEFAULT_AS_OF = "2026-07-01"
