"""Column expressions shared by the jobs: calendar labels, cleaning rules, statistics, plan-text parsing."""
