"""MLlib models trained on the warehouse. Inference runs in the cluster, with no external call per ticket."""
