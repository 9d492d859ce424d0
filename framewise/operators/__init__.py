"""DataFrame-to-DataFrame operators: cleaning, analytics, sales, frames, audits."""
