"""Column expressions shared by the jobs (key clean-up, splitting, tokenising)."""
