"""Graph analysis of the road network, with links as edges and junctions as nodes."""
