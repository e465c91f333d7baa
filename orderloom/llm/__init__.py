"""Text corpus and embedding preprocessing for language-model training.

``quality``          Kneser-Ney perplexity filtering at a per-language quantile of trusted text
``jaccard``          near-duplicate document detection using signature trees over word shingles
``substrings``       cross-document substring deduplication using external suffix sorting
``embedding_dedup``  near-duplicate vector detection using learned binary codes
``neighbours``       nearest-neighbour search using a k-means tree
``secret_scan``      credential detection, with a random forest to filter out false positives
``chat``             collapsing and rendering of conversation logs
``mixing``           source resampling to match target weights
``packing``          document packing into token sequences
``sharding``         record-to-shard assignment through virtual slots
``queries``          entry points that run each of these on a folder of exported tables
"""

from pyspark import cloudpickle

import orderloom

# Serialize this package's code with each task, so executors only need third-party dependencies.
cloudpickle.register_pickle_by_value(orderloom)
