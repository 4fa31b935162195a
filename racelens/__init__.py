"""racelens: typing-race history analytics on Spark DataFrames.

Every analysis is a plain function from DataFrame to DataFrame. The race table
(see :mod:`racelens.sources.history`) may hold any number of players; every
result starts with the player key, and nothing is collected to the Spark driver.
"""

from racelens.session import get_session, checkpoint_dir

__all__ = ["get_session", "checkpoint_dir"]
