"""Graph analytics on the invoice and ownership relationships between businesses."""
