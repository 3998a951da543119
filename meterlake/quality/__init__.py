"""Data quality: cleaning rules, checks, and audits of duplicates, refunds and schemas."""
