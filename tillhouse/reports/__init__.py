"""Analytic reports on payments, revenue, merchants, customers and disputes."""
