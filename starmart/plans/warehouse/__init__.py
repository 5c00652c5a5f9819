"""Star schema loads: five dimension tables, the fact table and auxiliary tables."""
