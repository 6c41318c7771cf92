"""Graph algorithms over edge tables of any size.

Traversing one edge per Spark stage would require a stage for every stop on a route. Instead, the graph
is partitioned into cells of bounded size (``cutting``), each task runs a block of searches across a whole cell
(``in_cell``), and joins propagate the searches between cells until convergence (``search``).
This is the subgraph-centric model of Tian et al., "From 'Think Like a Vertex' to 'Think Like a Graph'", 2013.
"""
