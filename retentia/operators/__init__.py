"""DataFrame -> DataFrame operators: staging, intervals, panel, cohorts, feeds."""
