"""DataFrame-to-DataFrame jobs: cleaning, profiles, facts, scopes and metrics."""
