"""Reports, audits and analyses of order lines."""
