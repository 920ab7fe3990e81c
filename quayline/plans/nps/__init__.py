"""Warehouse replication and reporting for Net Promoter Score (NPS) survey answers."""
