"""DataFrame operators: profiling, household features, calendar, sampling, scoring, evaluation."""
