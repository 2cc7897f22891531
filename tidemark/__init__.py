"""tidemark: Spark jobs for corporate-action notices and voice-support routing audits.

Two families of data work live here:

* Notices: captured broker web pages are parsed into dated corporate-action
  records (company, ticker, action type, ratio), packaged as result envelopes,
  profiled and summarised.
* Voice routing: each voice conversation is paired with the nearest transferred
  phone call from the same number, the queue the call reached is compared with
  the queue its department should reach, and new results are appended to a
  destination table that is never rewritten.

Every job is a DataFrame transformation or a Structured Streaming query; see
``tidemark.jobs`` for the entry points that read a folder of source tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
