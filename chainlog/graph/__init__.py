"""Algorithms on the payment graph, with wallets as vertices and payments as edges.

Iteration state is materialized to tables so that it survives executor loss. To handle skew, joins on a wallet
are sharded or use a ``lookup`` that Spark can split, spreading a high-degree wallet's edges across many tasks.
"""
