"""Clustering and dimensionality reduction: k-means, silhouette scores, Ward linkage, DBSCAN and PCA."""
