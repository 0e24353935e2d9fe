"""Prepare text corpora for training language models: filter, deduplicate, score, mix, pack and shard.

Nothing else in the library imports this package.
"""

from lakeferry.session import register_pickle_by_value

register_pickle_by_value(__name__)
