"""Multi-step jobs: refreshes, published layers and incremental maintenance."""
