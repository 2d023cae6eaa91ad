"""Rule-based monitors for fraud, outages and merchant risk."""
