"""Pipeline jobs: operators composed into stages that read one stored table and write the next.

Each stage provides a class that exposes its ``rows`` and a one-row ``report()``, a ``build_*`` function for use with
``DataFrame.transform``, and a ``store_*`` function that takes paths.
"""
