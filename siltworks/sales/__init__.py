"""Source tables of the order database, and the gold tables, reports and models built from them."""
