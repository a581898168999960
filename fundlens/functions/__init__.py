"""Column expressions shared by the plans: dates, gender text, trade signs."""
