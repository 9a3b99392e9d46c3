"""Vehicle registrations, the vehicle fleet and air passengers."""
