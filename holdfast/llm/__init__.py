"""Operators that turn a raw text corpus into training data for language models.

``html_text``  main content extraction from web pages
``quality``    model-based quality scoring
``simhash``    near-duplicate grouping by Hamming distance
``spotsigs``   boilerplate-insensitive fingerprinting and matching
``licenses``   license notice detection
``pii``        PII detection and redaction
``mixing``     source sampling to target weights
``packing``    document packing into token sequences
``sharding``   sharding into files with a byte limit
``search``     exact nearest-neighbour search by inner product
``queries``    entry points that apply each operator to a directory of tables

Document operators read ``text`` and, where documented, ``doc_id`` and ``source``. Other
columns pass through, unless an output column of the same name overwrites them.
Empty input produces an empty result with the usual schema. Invalid UTF-8 bytes
are decoded as U+FFFD; text that passes through unchanged keeps its original bytes.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
