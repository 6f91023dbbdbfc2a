"""The email communication graph, and graph algorithms implemented as DataFrame joins.

Iterative algorithms periodically write their state to the shared checkpoint directory, so an
executor failure loses at most one checkpoint interval. They run to convergence with no iteration limit.
"""
