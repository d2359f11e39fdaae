SELECT msno, city, bd, bd >= 10 AND bd <= 90 AS bd_is_valid, if(gender <> '', gender, NULL) AS gender,
    registered_via, registration_init_time
FROM members
