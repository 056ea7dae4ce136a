"""Named datasets (``datasets``) and the runnable jobs that build and store them (``jobs``)."""
