"""Graph analyses of completed person-to-person transfers between different wallets.

Each iteration is materialized to shared storage, which truncates lineage and survives executor
loss. Neighbours are aggregated, never collected, so high-degree nodes do not cause task skew.
"""
