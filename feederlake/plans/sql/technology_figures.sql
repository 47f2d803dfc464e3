-- An expression: the technology columns as a list.
[solarpv, energystoragesystem, wind, microturbine, synchronousgenerator, inductiongenerator,
 farmwaste, fuelcell, combinedheatandpower, gasturbine, hydro, internalcombustionengine,
 steamturbine, other]
