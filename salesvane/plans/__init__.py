"""Analysis plans: functions that take the sales tables and parameters and return a DataFrame."""
