"""coordscope: find coordinated and automated posting in large tables of social-media posts.

Every public function takes and returns Spark DataFrames. The heavy lifting is done by Spark's
own operators (scans, joins, aggregations, windows); Python workers are used only to build and
apply the isolation forest and to fit the density clusters.
"""

from coordscope.session import get_session, work_dir

__all__ = ["get_session", "work_dir"]
