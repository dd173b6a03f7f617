"""Table storage: published lake folders and the cluster's shared scratch folder."""
