"""Reports and audits as DataFrame-to-DataFrame functions."""
