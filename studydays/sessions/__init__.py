"""Site visit files that are counted using only their names: tasks, eye tracking, physiology and interviews."""
