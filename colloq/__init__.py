"""colloq: collocation mining over dated two-word counts with PySpark.

Raw n-gram records are parsed, cleaned of stop words, counted per decade and
scored by normalized pointwise mutual information; the strongest pairs of
each decade are kept. See ``colloq.plans.collocations.extract_collocations``.
"""

__version__ = "0.1.0"
