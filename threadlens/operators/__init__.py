"""DataFrame -> DataFrame operators over pages, posts, authors and archives.

* ``flatten``: landed pages to posts, metrics and author profiles.
* ``engagement``: daily engagement of one or many accounts and its variants.
* ``archive``: latest copies, keyword and time filters, run windows, paging.
* ``threads``: conversation and author reports, response times.
* ``profiles``, ``quality``, ``chains``: author state, data checks, cursor chains.
* ``graph``, ``texts``, ``sketches``, ``forecast``: networks, texts, approximations, forecasts.
* ``joins``, ``ranking``: skew-safe lookups, bounded broadcasts and top-k.
"""
