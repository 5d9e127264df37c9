"""Plans that wire operators into jobs."""
