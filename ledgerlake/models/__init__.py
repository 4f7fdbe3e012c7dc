"""Models trained on invoices, fraud verdicts and support notes."""
