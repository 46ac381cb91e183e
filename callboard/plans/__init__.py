"""Jobs composed from the operators: reports, checks, profiles and loads."""
