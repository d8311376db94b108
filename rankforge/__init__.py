"""rankforge: Spark jobs for the leaderboards, account upkeep and homepage statistics of a
rhythm-game server.

Entry points:

* ``rankforge.plans.queries``: one function per report, ``f(spark, source_folder, ...)``;
* ``rankforge.plans.refresh.run_refresh``: the full, resumable periodic run;
* ``rankforge.streaming.jobs``: the Structured Streaming jobs;
* ``rankforge.operators``: the DataFrame transformations the above are built from;
* ``rankforge.session.RECOMMENDED_CONF``: the Spark settings the jobs are designed for.
"""
