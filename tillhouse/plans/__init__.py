"""Multi-step jobs that initialize the warehouse and update it from the change feeds."""
