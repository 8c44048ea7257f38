"""Writers that never expose partial output and never delete the output of a previous run."""
