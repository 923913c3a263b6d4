"""RFM segments, principal components and clusters."""
