SELECT id, if(md5(id || '|42') < '3333', 'test', 'train') AS split FROM ${usable_films}
