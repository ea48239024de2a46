"""threadlens: social-listening analytics on Spark.

Posts that mention a brand's keyword are searched in an archive or read from
recorded search pages, landed as raw date-partitioned pages (bronze),
flattened into post and author tables (silver) and summarised per day into
engagement figures for a chosen account (gold).

Every stage is a plain DataFrame -> DataFrame function; reading and writing
happen at the edges (``threadlens.sources``) and whole jobs are composed in
``threadlens.plans``.  Streaming variants live in ``threadlens.streaming``.
"""

__version__ = "0.1.0"
