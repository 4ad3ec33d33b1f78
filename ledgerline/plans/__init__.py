"""Query plans: one module per subject area, one job function per report."""
