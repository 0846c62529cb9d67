"""Campaign metrics, audits and analyses."""
