"""fundlens: fund-ledger and pay-equity analytics on Spark DataFrames.

Every public function takes and returns DataFrames (or writes tables) so that
Catalyst plans the whole job; see README.md for the module map.
"""

__all__ = ["session", "jobs"]
