"""Web archives in the WARC 1.1 format, with a two-level index for random access to captures.

An archive is a folder containing:

- ``records/*.warc.gz``: the records, each stored as a separate gzip member.
- ``index/*.cdx.gz``: one line per record, sorted by URL key, in compressed blocks.
- ``index/*.idx.gz``: the first key and location of every block in each CDX file.
- ``manifest``: the key range of each index file. It is written last and commits the archive.
"""
