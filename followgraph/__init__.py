"""followgraph: follower-graph analytics on Spark DataFrames.

Every operator takes and returns DataFrames; Catalyst plans the work.
Subpackages:

* ``sources``   - reading the edge bag, raw text exports and writing outputs
* ``functions`` - column expressions shared by the parsers and operators
* ``operators`` - degree statistics, two-hop walks, triangles, events, sketches
* ``plans``     - iterative jobs: breadth-first search, PageRank, k-means
* ``streaming`` - Structured Streaming jobs over the follow/unfollow stream
"""

__version__ = "0.1.0"
