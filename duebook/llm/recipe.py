"""Corpus preparation settings shared by the queries and the pipeline."""

from duebook.llm.mixing import MixtureConfig, cycled_weights
from duebook.llm.packing import HarmonicPackingConfig
from duebook.llm.tokens import Vocabulary

VOCABULARY = Vocabulary("word_bpe_49k.json", end_id=2, by_word=True)
PACKING_CONFIG = HarmonicPackingConfig(capacity=4096)
MIXTURE_CONFIG = MixtureConfig(cycled_weights([3, 1, 2]), budget=1.5, max_rate=2.0)
NUM_SHARDS = 8
