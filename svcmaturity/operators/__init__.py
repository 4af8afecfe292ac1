"""DataFrame steps of the jobs: audit, cleaning, star schema, scoring and reports."""
