"""Whole jobs built from the operators: the reinfection study, the clinic extraction and exports."""
