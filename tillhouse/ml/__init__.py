"""Models of declines, disputes, fraud, merchant risk, customer segments and payment volume."""
