"""opsight: operational analytics jobs as Spark DataFrame operators.

Three independent jobs, each a chain of ``DataFrame -> DataFrame`` operators:

* the cache advisor mines a platform request log for frequent, slow request
  shapes, turns them into cache models and audits the cache export;
* rule assignment reconciles advertising accounts against assignment rules and
  plans the link and run actions that attach missing accounts;
* the link monitor detects product links that appear on shop pages between
  successive polls, in batch or with Structured Streaming.

``opsight.operators`` holds the operators, ``opsight.functions`` the column
expressions they share, ``opsight.sources`` the declared schemas and readers,
``opsight.plans`` the end-to-end jobs over a folder of tables and
``opsight.streaming`` the streaming forms.
"""

__version__ = "0.1.0"
