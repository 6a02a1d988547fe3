"""Reference SQL of the jobs whose result plain SQL can state, by job name."""

from snapfeed.plans import lookups, quality, versions

ORACLES = {
    "listing_failure_report": versions.LISTING_FAILURE_REPORT_SQL,
    "downtime_windows": versions.DOWNTIME_WINDOWS_SQL,
    "top_lookup_keys": lookups.TOP_LOOKUP_KEYS_SQL,
    "approx_heavy_lookup_keys": lookups.HEAVY_LOOKUP_KEYS_SQL,
    "validate_manifest": quality.VALIDATE_MANIFEST_SQL,
}
